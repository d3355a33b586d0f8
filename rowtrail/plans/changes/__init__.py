"""Jobs and reports on CDC envelopes and flattened change logs."""
