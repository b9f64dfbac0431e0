"""Patient identity resolution across records and registrations."""
