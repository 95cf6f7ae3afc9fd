"""Differentially private releases. Each call samples new noise and consumes its budget again."""
