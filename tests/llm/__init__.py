"""Tests for the corpus operators. All text, including insults and personal data, is synthetic."""
