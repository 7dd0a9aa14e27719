"""A second star schema, defined entirely in `model.yaml`, that demonstrates the operators on other tables."""
