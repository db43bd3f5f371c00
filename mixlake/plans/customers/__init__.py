"""The customer domain: segments, the directory, the combined profile, history and ownership."""
