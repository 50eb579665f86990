SELECT id, tracking_number, tags FROM parcels WHERE list_contains(tags, 'fragile')
