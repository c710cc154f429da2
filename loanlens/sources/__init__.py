"""Source readers and atomic writers, so that an interrupted job never exposes partial output."""
