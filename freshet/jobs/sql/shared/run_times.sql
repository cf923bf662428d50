SELECT unnest(generate_series(
    TIMESTAMPTZ '2026-03-01 00:10:00+00', TIMESTAMPTZ '2026-03-02 12:10:00+00', INTERVAL 2 HOUR
)) AS run_at
