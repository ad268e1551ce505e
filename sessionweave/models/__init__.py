"""Models of session boundaries, late-arriving data and device behaviour, trained on the logs."""
