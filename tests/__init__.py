"""Shared test helpers and tests of the reelrank package."""
