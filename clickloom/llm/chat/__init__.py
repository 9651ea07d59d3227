"""Convert prompt, instruction and message records in various layouts to training text using one chat template."""
