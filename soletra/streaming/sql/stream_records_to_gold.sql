-- uses: event_feed=stream_landing, panel=silver_as_panel, gold_target_vs_result
SELECT gold_target_vs_result.*, source FROM gold_target_vs_result JOIN panel USING (municipality_id, year)
