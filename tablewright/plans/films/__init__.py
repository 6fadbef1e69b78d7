"""Film catalogue queries."""
