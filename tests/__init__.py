"""Tests for the library. All people, addresses and passwords in the test data are fictitious."""
