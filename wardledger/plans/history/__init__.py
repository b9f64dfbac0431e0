"""Query and maintain the snapshot history that repeated full pulls write to a target."""
