"""Repair, merge and cleanup jobs for the store. Each commits one journalled change, so it is safe to interrupt."""
