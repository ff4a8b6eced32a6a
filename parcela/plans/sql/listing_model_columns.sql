-- The model columns present in the listings, in table order.
SELECT numPhotos, floor, price, propertyType, size, exterior, rooms, bathrooms, neighborhood, distance, hasVideo, status, hasLift, hasPlan FROM listing_snapshots
