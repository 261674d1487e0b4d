"""Test data and a pure-Python reference model of the payment flow for verifying job output."""
