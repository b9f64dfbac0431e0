"""Treatment indicators for enrolment, retention, attrition and treatment response."""
