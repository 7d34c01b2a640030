"""What every other package stands on: the session, file locations, scratch space and sizes."""
