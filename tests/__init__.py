"""Tests for the loanrisk library."""
