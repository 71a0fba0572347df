"""Jobs that chain operators and store their results in a lake."""
