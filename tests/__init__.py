"""Tests for lastleg."""
