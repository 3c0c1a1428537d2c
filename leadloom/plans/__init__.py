"""Jobs that orchestrate warehouse loads, builds and checks."""
