"""End-to-end billing jobs composed from the operators."""
