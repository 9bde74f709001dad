"""Network reliability metrics derived from the fault history."""
