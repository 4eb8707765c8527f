"""Jobs that wire sources, operators and the model together."""
