"""Reusable DataFrame operators over keyed daily series."""
