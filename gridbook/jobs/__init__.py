"""Jobs that load, validate, maintain and publish a registry database."""
