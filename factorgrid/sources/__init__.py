"""Loading and cleaning the raw inputs of the study."""
