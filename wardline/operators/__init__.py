"""DataFrame-to-DataFrame operators of the admission pipeline and its reports."""
