"""Audience metrics by channel, program, device and location."""
