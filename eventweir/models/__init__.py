"""Features and models that downstream consumers derive from the event table."""
