"""Models and indexes trained on data in the lake."""
