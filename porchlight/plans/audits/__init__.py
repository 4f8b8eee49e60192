"""Audit jobs that reconcile records across systems and check them against business rules."""
