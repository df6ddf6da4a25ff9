"""Host-level analysis: behaviour, request rates and similarity between hosts."""
