"""Solana program layouts: instruction prefixes, account roles, Borsh fields.

Types are written as text: ``u8 u16 u32 u64 u128 i32 i64 i128 bool address
string``, ``option(T)`` (1-byte tag), ``option4(T)`` (4-byte tag, payload
always reserved), ``array(T)`` (4-byte length), ``T[n]`` (fixed), and the
names of the structs and enums below.  Fields are in declaration order.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    name: str
    type: str


@dataclass(frozen=True)
class InstructionLayout:
    name: str
    prefix: str  # hex, no 0x
    args: tuple[Field, ...]
    roles: tuple[str, ...]


@dataclass(frozen=True)
class RecordLayout:
    """An event or account layout: a prefix or header, then fields."""

    name: str
    prefix: str  # hex discriminator, '' when none
    fields: tuple[Field, ...]
    header_bytes: int = 0


def _fields(spec: str) -> tuple[Field, ...]:
    out = []
    depth, cur = 0, ""
    for ch in spec + ",":
        if ch == "," and depth == 0:
            if cur.strip():
                name, typ = cur.strip().split(" ", 1)
                out.append(Field(name, typ.strip()))
            cur = ""
            continue
        depth += ch == "("
        depth -= ch == ")"
        cur += ch
    return tuple(out)


def _roles(spec: str) -> tuple[str, ...]:
    return tuple(r.strip() for r in spec.split(",") if r.strip())


def _ix(name: str, prefix: str, args: str, roles: str) -> InstructionLayout:
    return InstructionLayout(name, prefix.removeprefix("0x"), _fields(args), _roles(roles))


# Pool program on mainnet.
WHIRLPOOL_PROGRAM = "whirLbMiicVdio4qvUfM5KAg6Ct8VwpYzGff3uctyCc"
# SPL Token program on mainnet.
TOKEN_PROGRAM = "TokenkegQfeZyiNwAJbNbGKPFXCWuBvf9Ss623VQ5DA"

# Nested structs of the pool program.
STRUCTS: dict[str, tuple[Field, ...]] = {
    "OpenPositionBumps": _fields("positionBump u8"),
    "OpenPositionWithMetadataBumps": _fields("positionBump u8, metadataBump u8"),
    "PositionRewardInfo": _fields("growthInsideCheckpoint u128, amountOwed u64"),
    "Tick": _fields(
        "initialized bool, liquidityNet i128, liquidityGross u128, feeGrowthOutsideA u128, "
        "feeGrowthOutsideB u128, rewardGrowthsOutside u128[3]"
    ),
    "WhirlpoolRewardInfo": _fields(
        "mint address, vault address, authority address, emissionsPerSecondX64 u128, growthGlobalX64 u128"
    ),
    "WhirlpoolBumps": _fields("whirlpoolBump u8"),
    "RemainingAccountsSlice": _fields("accountsType AccountsType, length u8"),
    "RemainingAccountsInfo": _fields("slices array(RemainingAccountsSlice)"),
}

# 1-byte enums: variant names from 0.
ENUMS: dict[str, tuple[str, ...]] = {
    "CurrIndex": ("Below", "Inside", "Above"),
    "TickLabel": ("Upper", "Lower"),
    "Direction": ("Left", "Right"),
    "AccountsType": (
        "TransferHookA", "TransferHookB", "TransferHookReward", "TransferHookInput",
        "TransferHookIntermediate", "TransferHookOutput", "SupplementalTickArrays",
        "SupplementalTickArraysOne", "SupplementalTickArraysTwo",
    ),
    "AccountState": ("Uninitialized", "Initialized", "Frozen"),
    "AuthorityType": ("MintTokens", "FreezeAccount", "AccountOwner", "CloseAccount"),
}

RAI = "remainingAccountsInfo option(RemainingAccountsInfo)"

# Pool program instructions (8-byte prefixes).
WHIRLPOOL_INSTRUCTIONS = (
    _ix("initializeConfig", "d07f1501c2bec446",
        "feeAuthority address, collectProtocolFeesAuthority address, rewardEmissionsSuperAuthority address, defaultProtocolFeeRate u16",
        "config, funder, systemProgram"),
    _ix("initializePool", "5fb40aac54aee828", "bumps WhirlpoolBumps, tickSpacing u16, initialSqrtPrice u128",
        "whirlpoolsConfig, tokenMintA, tokenMintB, funder, whirlpool, tokenVaultA, tokenVaultB, feeTier, tokenProgram, systemProgram, rent"),
    _ix("initializeTickArray", "0bbcc1d68d5b95b8", "startTickIndex i32", "whirlpool, funder, tickArray, systemProgram"),
    _ix("initializeFeeTier", "b74a9ca070022a1e", "tickSpacing u16, defaultFeeRate u16",
        "config, feeTier, funder, feeAuthority, systemProgram"),
    _ix("initializeReward", "5f87c0c4f281e644", "rewardIndex u8",
        "rewardAuthority, funder, whirlpool, rewardMint, rewardVault, tokenProgram, systemProgram, rent"),
    _ix("setRewardEmissions", "0dc556a86db01bf4", "rewardIndex u8, emissionsPerSecondX64 u128",
        "whirlpool, rewardAuthority, rewardVault"),
    _ix("openPosition", "87802f4d0f98f031", "bumps OpenPositionBumps, tickLowerIndex i32, tickUpperIndex i32",
        "funder, owner, position, positionMint, positionTokenAccount, whirlpool, tokenProgram, systemProgram, rent, associatedTokenProgram"),
    _ix("openPositionWithMetadata", "f21d86303a6e0e3c",
        "bumps OpenPositionWithMetadataBumps, tickLowerIndex i32, tickUpperIndex i32",
        "funder, owner, position, positionMint, positionMetadataAccount, positionTokenAccount, whirlpool, tokenProgram, systemProgram, rent, associatedTokenProgram, metadataProgram, metadataUpdateAuth"),
    _ix("increaseLiquidity", "2e9cf3760dcdfbb2", "liquidityAmount u128, tokenMaxA u64, tokenMaxB u64",
        "whirlpool, tokenProgram, positionAuthority, position, positionTokenAccount, tokenOwnerAccountA, tokenOwnerAccountB, tokenVaultA, tokenVaultB, tickArrayLower, tickArrayUpper"),
    _ix("decreaseLiquidity", "a026d06f685b2c01", "liquidityAmount u128, tokenMinA u64, tokenMinB u64",
        "whirlpool, tokenProgram, positionAuthority, position, positionTokenAccount, tokenOwnerAccountA, tokenOwnerAccountB, tokenVaultA, tokenVaultB, tickArrayLower, tickArrayUpper"),
    _ix("updateFeesAndRewards", "9ae6fa0decd14bdf", "", "whirlpool, position, tickArrayLower, tickArrayUpper"),
    _ix("collectFees", "a498cf631eba13b6", "",
        "whirlpool, positionAuthority, position, positionTokenAccount, tokenOwnerAccountA, tokenVaultA, tokenOwnerAccountB, tokenVaultB, tokenProgram"),
    _ix("collectReward", "4605845756ebb122", "rewardIndex u8",
        "whirlpool, positionAuthority, position, positionTokenAccount, rewardOwnerAccount, rewardVault, tokenProgram"),
    _ix("collectProtocolFees", "1643176296b246dc", "",
        "whirlpoolsConfig, whirlpool, collectProtocolFeesAuthority, tokenVaultA, tokenVaultB, tokenDestinationA, tokenDestinationB, tokenProgram"),
    _ix("swap", "f8c69e91e17587c8",
        "amount u64, otherAmountThreshold u64, sqrtPriceLimit u128, amountSpecifiedIsInput bool, aToB bool",
        "tokenProgram, tokenAuthority, whirlpool, tokenOwnerAccountA, tokenVaultA, tokenOwnerAccountB, tokenVaultB, tickArray0, tickArray1, tickArray2, oracle"),
    _ix("closePosition", "7b86510031446262", "",
        "positionAuthority, receiver, position, positionMint, positionTokenAccount, tokenProgram"),
    _ix("setDefaultFeeRate", "76d7d69db6e5d0e4", "defaultFeeRate u16", "whirlpoolsConfig, feeTier, feeAuthority"),
    _ix("setDefaultProtocolFeeRate", "6bcdf9e297235600", "defaultProtocolFeeRate u16", "whirlpoolsConfig, feeAuthority"),
    _ix("setFeeRate", "35f38941088c9e06", "feeRate u16", "whirlpoolsConfig, whirlpool, feeAuthority"),
    _ix("setProtocolFeeRate", "5f0704329a4f9c83", "protocolFeeRate u16", "whirlpoolsConfig, whirlpool, feeAuthority"),
    _ix("setFeeAuthority", "1f013257ed656184", "", "whirlpoolsConfig, feeAuthority, newFeeAuthority"),
    _ix("setCollectProtocolFeesAuthority", "22965df48be1e943", "",
        "whirlpoolsConfig, collectProtocolFeesAuthority, newCollectProtocolFeesAuthority"),
    _ix("setRewardAuthority", "2227b7fc531c557f", "rewardIndex u8", "whirlpool, rewardAuthority, newRewardAuthority"),
    _ix("setRewardAuthorityBySuperAuthority", "f09ac9c6945d3819", "rewardIndex u8",
        "whirlpoolsConfig, whirlpool, rewardEmissionsSuperAuthority, newRewardAuthority"),
    _ix("setRewardEmissionsSuperAuthority", "cf05c8d17a3852b7", "",
        "whirlpoolsConfig, rewardEmissionsSuperAuthority, newRewardEmissionsSuperAuthority"),
    _ix("twoHopSwap", "c360ed6c44a2dbe6",
        "amount u64, otherAmountThreshold u64, amountSpecifiedIsInput bool, aToBOne bool, aToBTwo bool, sqrtPriceLimitOne u128, sqrtPriceLimitTwo u128",
        "tokenProgram, tokenAuthority, whirlpoolOne, whirlpoolTwo, tokenOwnerAccountOneA, tokenVaultOneA, tokenOwnerAccountOneB, tokenVaultOneB, tokenOwnerAccountTwoA, tokenVaultTwoA, tokenOwnerAccountTwoB, tokenVaultTwoB, tickArrayOne0, tickArrayOne1, tickArrayOne2, tickArrayTwo0, tickArrayTwo1, tickArrayTwo2, oracleOne, oracleTwo"),
    _ix("initializePositionBundle", "752df1951812c241", "",
        "positionBundle, positionBundleMint, positionBundleTokenAccount, positionBundleOwner, funder, tokenProgram, systemProgram, rent, associatedTokenProgram"),
    _ix("initializePositionBundleWithMetadata", "5d7c10b3f98373f5", "",
        "positionBundle, positionBundleMint, positionBundleMetadata, positionBundleTokenAccount, positionBundleOwner, funder, metadataUpdateAuth, tokenProgram, systemProgram, rent, associatedTokenProgram, metadataProgram"),
    _ix("deletePositionBundle", "64196302d9ef7cad", "",
        "positionBundle, positionBundleMint, positionBundleTokenAccount, positionBundleOwner, receiver, tokenProgram"),
    _ix("openBundledPosition", "a9717eabd5acd431", "bundleIndex u16, tickLowerIndex i32, tickUpperIndex i32",
        "bundledPosition, positionBundle, positionBundleTokenAccount, positionBundleAuthority, whirlpool, funder, systemProgram, rent"),
    _ix("closeBundledPosition", "2924d8f51b556743", "bundleIndex u16",
        "bundledPosition, positionBundle, positionBundleTokenAccount, positionBundleAuthority, receiver"),
    _ix("collectFeesV2", "cf755fbfe5b4e20f", RAI,
        "whirlpool, positionAuthority, position, positionTokenAccount, tokenMintA, tokenMintB, tokenOwnerAccountA, tokenVaultA, tokenOwnerAccountB, tokenVaultB, tokenProgramA, tokenProgramB, memoProgram"),
    _ix("collectProtocolFeesV2", "6780de8672c816c8", RAI,
        "whirlpoolsConfig, whirlpool, collectProtocolFeesAuthority, tokenMintA, tokenMintB, tokenVaultA, tokenVaultB, tokenDestinationA, tokenDestinationB, tokenProgramA, tokenProgramB, memoProgram"),
    _ix("collectRewardV2", "b16b25b4a01331d1", "rewardIndex u8, " + RAI,
        "whirlpool, positionAuthority, position, positionTokenAccount, rewardOwnerAccount, rewardMint, rewardVault, rewardTokenProgram, memoProgram"),
    _ix("decreaseLiquidityV2", "3a7fbc3e4f52c460", "liquidityAmount u128, tokenMinA u64, tokenMinB u64, " + RAI,
        "whirlpool, tokenProgramA, tokenProgramB, memoProgram, positionAuthority, position, positionTokenAccount, tokenMintA, tokenMintB, tokenOwnerAccountA, tokenOwnerAccountB, tokenVaultA, tokenVaultB, tickArrayLower, tickArrayUpper"),
    _ix("increaseLiquidityV2", "851d59df45eeb00a", "liquidityAmount u128, tokenMaxA u64, tokenMaxB u64, " + RAI,
        "whirlpool, tokenProgramA, tokenProgramB, memoProgram, positionAuthority, position, positionTokenAccount, tokenMintA, tokenMintB, tokenOwnerAccountA, tokenOwnerAccountB, tokenVaultA, tokenVaultB, tickArrayLower, tickArrayUpper"),
    _ix("initializePoolV2", "cf2d57f21b3fcc43", "tickSpacing u16, initialSqrtPrice u128",
        "whirlpoolsConfig, tokenMintA, tokenMintB, tokenBadgeA, tokenBadgeB, funder, whirlpool, tokenVaultA, tokenVaultB, feeTier, tokenProgramA, tokenProgramB, systemProgram, rent"),
    _ix("initializeRewardV2", "5b014d32ebe58531", "rewardIndex u8",
        "rewardAuthority, funder, whirlpool, rewardMint, rewardTokenBadge, rewardVault, rewardTokenProgram, systemProgram, rent"),
    _ix("setRewardEmissionsV2", "72e44820c130a066", "rewardIndex u8, emissionsPerSecondX64 u128",
        "whirlpool, rewardAuthority, rewardVault"),
    _ix("swapV2", "2b04ed0b1ac91e62",
        "amount u64, otherAmountThreshold u64, sqrtPriceLimit u128, amountSpecifiedIsInput bool, aToB bool, " + RAI,
        "tokenProgramA, tokenProgramB, memoProgram, tokenAuthority, whirlpool, tokenMintA, tokenMintB, tokenOwnerAccountA, tokenVaultA, tokenOwnerAccountB, tokenVaultB, tickArray0, tickArray1, tickArray2, oracle"),
    _ix("twoHopSwapV2", "ba8fd11dfe02c275",
        "amount u64, otherAmountThreshold u64, amountSpecifiedIsInput bool, aToBOne bool, aToBTwo bool, sqrtPriceLimitOne u128, sqrtPriceLimitTwo u128, " + RAI,
        "whirlpoolOne, whirlpoolTwo, tokenMintInput, tokenMintIntermediate, tokenMintOutput, tokenProgramInput, tokenProgramIntermediate, tokenProgramOutput, tokenOwnerAccountInput, tokenVaultOneInput, tokenVaultOneIntermediate, tokenVaultTwoIntermediate, tokenVaultTwoOutput, tokenOwnerAccountOutput, tokenAuthority, tickArrayOne0, tickArrayOne1, tickArrayOne2, tickArrayTwo0, tickArrayTwo1, tickArrayTwo2, oracleOne, oracleTwo, memoProgram"),
    _ix("initializeConfigExtension", "370935097239d134", "", "config, configExtension, funder, feeAuthority, systemProgram"),
    _ix("setConfigExtensionAuthority", "2c5ef17418bc3c8f", "",
        "whirlpoolsConfig, whirlpoolsConfigExtension, configExtensionAuthority, newConfigExtensionAuthority"),
    _ix("setTokenBadgeAuthority", "cfca0420cd4f0db2", "",
        "whirlpoolsConfig, whirlpoolsConfigExtension, configExtensionAuthority, newTokenBadgeAuthority"),
    _ix("initializeTokenBadge", "fd4dcd5f1be059df", "",
        "whirlpoolsConfig, whirlpoolsConfigExtension, tokenBadgeAuthority, tokenMint, tokenBadge, funder, systemProgram"),
    _ix("deleteTokenBadge", "35924408127511b9", "",
        "whirlpoolsConfig, whirlpoolsConfigExtension, tokenBadgeAuthority, tokenMint, tokenBadge, receiver"),
)

WHIRLPOOL_SWAPS = tuple(i for i in WHIRLPOOL_INSTRUCTIONS if i.name in ("swap", "swapV2"))
WHIRLPOOL_OTHER_INSTRUCTIONS = tuple(i for i in WHIRLPOOL_INSTRUCTIONS if i.name not in ("swap", "swapV2"))

# SPL Token program instructions (1-byte prefixes).
SPL_INSTRUCTIONS = (
    _ix("initializeMint", "00", "decimals u8, mintAuthority address, freezeAuthority option(address)", "mint, rent"),
    _ix("initializeAccount", "01", "", "accountToInitialize, mint, owner, rentSysvar"),
    _ix("initializeMultisig", "02", "noOfSignersRequired u8", "multisig, rent, signers"),
    _ix("transfer", "03", "amount u64", "source, destination, authority, signers"),
    _ix("approve", "04", "amount u64", "source, delegate, owner, signers"),
    _ix("revoke", "05", "", "source, owner, signers"),
    _ix("setAuthority", "06", "authorityType AuthorityType, newAuthority option(address)", "mint, currentAuthority, signers"),
    _ix("mintTo", "07", "amount u64", "mint, mintTo, mintAuthority, signers"),
    _ix("burn", "08", "amount u64", "burnAccount, mint, owner, signers"),
    _ix("closeAccount", "09", "", "closeAccount, destination, owner, signers"),
    _ix("freezeAccount", "0a", "", "freezeAccount, mint, owner, signers"),
    _ix("thawAccount", "0b", "", "thawAccount, mint, owner, signers"),
    _ix("transferChecked", "0c", "amount u64, decimals u8", "source, tokenMint, destination, owner, signers"),
    _ix("approveChecked", "0d", "amount u64, decimals u8", "source, tokenMint, delegate, owner, signers"),
    _ix("mintToChecked", "0e", "amount u64, decimals u8", "tokenMint, mintTo, mintAuthority, signers"),
    _ix("burnChecked", "0f", "amount u64, decimals u8", "burnAccount, tokenMint, owner, signers"),
    _ix("initializeAccount2", "10", "owner address", "initializeAccount, associatedMint, rentSysvar"),
    _ix("syncNative", "11", "", "nativeTokenAccount"),
    _ix("initializeAccount3", "12", "owner address", "initializeAccount, associatedMint"),
    _ix("initializeMultisig2", "13", "m u8", "initializeAccount, signers"),
    _ix("initializeMint2", "14", "decimals u8, mintAuthority address, freezeAuthority option(address)", "mint"),
    _ix("getAccountDataSize", "15", "", "mint"),
    _ix("initializeImmutableOwner", "16", "", "initializeAccount"),
    _ix("amountToUiAmount", "17", "amount u64", "mint"),
    _ix("uiAmountToAmount", "18", "uiAmount string", "mint"),
)

# Pool program events (8-byte prefixes).
LIQUIDITY_FIELDS = (
    "whirlpool address, position address, tickLowerIndex i32, tickUpperIndex i32, liquidity u128, "
    "tokenAAmount u64, tokenBAmount u64, tokenATransferFee u64, tokenBTransferFee u64"
)
WHIRLPOOL_EVENTS = (
    RecordLayout("LiquidityDecreased", "a601244770cab5ab", _fields(LIQUIDITY_FIELDS)),
    RecordLayout("LiquidityIncreased", "1e0790b566fe9ba1", _fields(LIQUIDITY_FIELDS)),
    RecordLayout(
        "Traded", "e1ca49af932ba096",
        _fields(
            "whirlpool address, aToB bool, preSqrtPrice u128, postSqrtPrice u128, inputAmount u64, outputAmount u64, "
            "inputTransferFee u64, outputTransferFee u64, lpFee u64, protocolFee u64"
        ),
    ),
)

# Account layouts; kind and header length are arguments of the decoder.
ACCOUNTS = {
    "WhirlpoolsConfigExtension": _fields("whirlpoolsConfig address, configExtensionAuthority address, tokenBadgeAuthority address"),
    "WhirlpoolsConfig": _fields(
        "feeAuthority address, collectProtocolFeesAuthority address, rewardEmissionsSuperAuthority address, defaultProtocolFeeRate u16"
    ),
    "FeeTier": _fields("whirlpoolsConfig address, tickSpacing u16, defaultFeeRate u16"),
    "PositionBundle": _fields("positionBundleMint address, positionBitmap u8[32]"),
    "Position": _fields(
        "whirlpool address, positionMint address, liquidity u128, tickLowerIndex i32, tickUpperIndex i32, "
        "feeGrowthCheckpointA u128, feeOwedA u64, feeGrowthCheckpointB u128, feeOwedB u64, rewardInfos PositionRewardInfo[3]"
    ),
    "TickArray": _fields("startTickIndex i32, ticks Tick[88], whirlpool address"),
    "TokenBadge": _fields("whirlpoolsConfig address, tokenMint address"),
    "Whirlpool": _fields(
        "whirlpoolsConfig address, whirlpoolBump u8[1], tickSpacing u16, tickSpacingSeed u8[2], feeRate u16, "
        "protocolFeeRate u16, liquidity u128, sqrtPrice u128, tickCurrentIndex i32, protocolFeeOwedA u64, "
        "protocolFeeOwedB u64, tokenMintA address, tokenVaultA address, feeGrowthGlobalA u128, tokenMintB address, "
        "tokenVaultB address, feeGrowthGlobalB u128, rewardLastUpdatedTimestamp u64, rewardInfos WhirlpoolRewardInfo[3]"
    ),
    "MintAccount": _fields(
        "mintAuthority option4(address), supply u64, decimals u8, isInitialized bool, freezeAuthority option4(address)"
    ),
    "TokenAccount": _fields(
        "mint address, owner address, amount u64, delegate option4(address), state AccountState, "
        "isNative option4(u64), delegatedAmount u64, closeAuthority option4(address)"
    ),
    "MultisigAccount": _fields(
        "numOfSignersRequired u8, numOfValidSignersRequired u8, isInitialized bool, signers address[11]"
    ),
}

# Header bytes before the fields of each account kind in the snapshot table:
# the pool program's accounts start with an 8-byte discriminator, SPL accounts with none.
DEFAULT_HEADERS = {k: (0 if k in ("MintAccount", "TokenAccount", "MultisigAccount") else 8) for k in ACCOUNTS}
