SELECT code, event_ms, hex(encode(code)) AS payload_hex FROM codes WHERE event_ms IS NOT NULL
