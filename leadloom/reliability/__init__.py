"""Service health, dependency risk and on-call analytics."""
