"""Tests for the corpus operators. All test texts are synthetic."""
