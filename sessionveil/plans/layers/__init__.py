"""Jobs that build the Silver and Gold layers."""
