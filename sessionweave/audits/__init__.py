"""Read-only audits of deliveries, markers, the session store and stored session ids."""
