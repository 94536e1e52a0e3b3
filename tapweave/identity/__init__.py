"""Entity resolution: match the chips, numbers and codes that identify the same physical ticket."""
