"""Writers: the lake, the message topic and the partitioned price table."""
