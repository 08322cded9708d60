"""Definition and execution of jobs, templates and requests."""
