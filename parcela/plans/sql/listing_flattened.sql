-- Listings with the detailedType and suggestedTexts fields as columns.
SELECT propertyCode, snapshot, loaded_at, thumbnail, numPhotos, floor, price, propertyType, operation, size, exterior, rooms, bathrooms, address, province, municipality, district, country, neighborhood, latitude, longitude, showAddress, url, distance, hasVideo, status, newDevelopment, hasLift, priceByArea, hasPlan, has3DTour, has360, hasStaging, topNewDevelopment, description, detailedType.typology AS typology, detailedType.subTypology AS subTypology, suggestedTexts.subtitle AS subtitle, suggestedTexts.title AS title FROM listing_snapshots
