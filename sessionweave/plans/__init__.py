"""Batch jobs for ingesting deliveries into the session store and for generating deliveries."""
