SELECT matnr, werks, mmsta, ts_update_dlk FROM assortment WHERE ts_update_dlk >= TIMESTAMPTZ '2026-03-10 00:00:00+00'
