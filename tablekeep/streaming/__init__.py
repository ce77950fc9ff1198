"""Loads and checks that run as files arrive. A stream's checkpoint replaces the run interval."""
