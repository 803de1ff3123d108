"""Tests for sensorframe."""
