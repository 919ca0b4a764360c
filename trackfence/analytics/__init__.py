"""Reports and map layers derived from the tracks."""
