SELECT *, NULL::BIGINT AS sequence_number FROM measurement_events
