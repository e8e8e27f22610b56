from hypothesis import settings

# Disable the deadline because a test's first example includes the time to import Arrow's compute kernels.
settings.register_profile("unhurried", deadline=None)
settings.load_profile("unhurried")
