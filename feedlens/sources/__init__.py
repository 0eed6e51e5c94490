"""Where feed rows come from and go to: stored tables, landed topic files,
relational sources, offset slices and samples, and publishing."""
