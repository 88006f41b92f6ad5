"""The earnings-versus-returns study, step by step and as whole jobs."""
