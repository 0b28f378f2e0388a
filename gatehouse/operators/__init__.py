"""Pure DataFrame -> DataFrame operators over the estate tables."""
