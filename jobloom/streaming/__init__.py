"""Run templates and incrementally update stored results over file streams."""
