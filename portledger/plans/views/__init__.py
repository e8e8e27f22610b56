"""Named views: catalog, browsing, ad-hoc SQL and exports."""
