"""End-to-end jobs, composed of operators, the model and the stores."""
