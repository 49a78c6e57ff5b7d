"""Quality, volume, history and identity analyses of the raw record archive."""
