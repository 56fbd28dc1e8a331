"""Column-level functions: clocks, calendars, text clean-up, weather codes and geometry."""
