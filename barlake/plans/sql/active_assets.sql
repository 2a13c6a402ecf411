SELECT ticker, exchange FROM tracked_assets WHERE is_active
