"""Pipeline orchestration: stage and strategy selection, ordered execution, reporting and replay."""
