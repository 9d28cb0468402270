"""Tests for the corpus operators. All texts and vectors are synthetic."""
