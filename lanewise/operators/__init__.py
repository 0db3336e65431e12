"""DataFrame -> DataFrame operators over readings, locations and boundaries."""
