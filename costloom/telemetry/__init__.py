"""VM telemetry pipeline that turns archived files and raw samples into hourly cost series."""
