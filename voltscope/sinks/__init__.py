"""Writers: topic payloads, time-bucketed archives, versioned upsert tables and retrying delivery."""
