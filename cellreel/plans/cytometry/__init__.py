"""Jobs and reports on cell measurements, samples and researchers."""
