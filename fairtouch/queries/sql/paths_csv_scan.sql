SELECT user_pathr, timeline FROM conversion_paths
