"""Domain-agnostic DataFrame operators for dimensional modelling."""
