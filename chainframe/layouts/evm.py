"""EVM event and function layouts: names, topic hashes, selectors and fields.

A JSON ABI carries no topic hashes and Spark has no Keccak-256, so each event
states its topic0 and each function its 4-byte selector.  Fields are listed in
declaration order; ``indexed`` fields of events sit in topics 1..3.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Param:
    name: str
    type: str
    indexed: bool = False


@dataclass(frozen=True)
class EventLayout:
    name: str
    topic0: str
    params: tuple[Param, ...]

    @property
    def indexed(self) -> tuple[Param, ...]:
        return tuple(p for p in self.params if p.indexed)

    @property
    def plain(self) -> tuple[Param, ...]:
        return tuple(p for p in self.params if not p.indexed)


@dataclass(frozen=True)
class FunctionLayout:
    name: str
    selector: str
    args: tuple[Param, ...] = field(default_factory=tuple)
    returns: tuple[Param, ...] = field(default_factory=tuple)


def _params(spec: str) -> tuple[Param, ...]:
    """Parse ``"from address*, to address*, value uint256"``; ``*`` marks indexed."""
    out = []
    for part in filter(None, (p.strip() for p in spec.split(","))):
        name, typ = part.split()
        out.append(Param(name, typ.rstrip("*"), typ.endswith("*")))
    return tuple(out)


def _event(name: str, topic0: str, spec: str) -> EventLayout:
    return EventLayout(name, topic0, _params(spec))


def _fn(name: str, selector: str, args: str = "", returns: str = "") -> FunctionLayout:
    rets = _params(returns)
    # Unnamed single returns are called _0, as in the generated bindings.
    return FunctionLayout(name, selector, _params(args), rets)


# ERC-20 events.
ERC20_APPROVAL = _event(
    "Approval",
    "0x8c5be1e5ebec7d5bd14f71427d1e84f3dd0314c0f7b2291e5b200ac8c7c3b925",
    "owner address*, spender address*, value uint256",
)
ERC20_TRANSFER = _event(
    "Transfer",
    "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef",
    "from address*, to address*, value uint256",
)
ERC20_EVENTS = (ERC20_APPROVAL, ERC20_TRANSFER)

# Concentrated-liquidity (V3) pool events.
V3_BURN = _event(
    "Burn",
    "0x0c396cd989a39f4459b5fa1aed6a9a8dcdbc45908acfd67e028cd568da98982c",
    "owner address*, tickLower int24*, tickUpper int24*, amount uint128, amount0 uint256, amount1 uint256",
)
V3_COLLECT = _event(
    "Collect",
    "0x70935338e69775456a85ddef226c395fb668b63fa0115f5f20610b388e6ca9c0",
    "owner address*, recipient address, tickLower int24*, tickUpper int24*, amount0 uint128, amount1 uint128",
)
V3_COLLECT_PROTOCOL = _event(
    "CollectProtocol",
    "0x596b573906218d3411850b26a6b437d6c4522fdb43d2d2386263f86d50b8b151",
    "sender address*, recipient address*, amount0 uint128, amount1 uint128",
)
V3_FLASH = _event(
    "Flash",
    "0xbdbdb71d7860376ba52b25a5028beea23581364a40522f6bcfb86bb1f2dca633",
    "sender address*, recipient address*, amount0 uint256, amount1 uint256, paid0 uint256, paid1 uint256",
)
V3_INCREASE_OBSERVATION_CARDINALITY_NEXT = _event(
    "IncreaseObservationCardinalityNext",
    "0xac49e518f90a358f652e4400164f05a5d8f7e35e7747279bc3a93dbf584e125a",
    "observationCardinalityNextOld uint16, observationCardinalityNextNew uint16",
)
V3_INITIALIZE = _event(
    "Initialize",
    "0x98636036cb66a9c19a37435efc1e90142190214e8abeb821bdba3f2990dd4c95",
    "sqrtPriceX96 uint160, tick int24",
)
V3_MINT = _event(
    "Mint",
    "0x7a53080ba414158be7ec69b987b5fb7d07dee101fe85488f0853ae16239d0bde",
    "sender address, owner address*, tickLower int24*, tickUpper int24*, amount uint128, amount0 uint256, amount1 uint256",
)
V3_SET_FEE_PROTOCOL = _event(
    "SetFeeProtocol",
    "0x973d8d92bb299f4af6ce49b52a8adb85ae46b9f214c4c4fc06ac77401237b133",
    "feeProtocol0Old uint8, feeProtocol1Old uint8, feeProtocol0New uint8, feeProtocol1New uint8",
)
V3_SWAP = _event(
    "Swap",
    "0xc42079f94a6350d7e6235f29174924f928cc2ac818eb64fed8004e115fbcca67",
    "sender address*, recipient address*, amount0 int256, amount1 int256, sqrtPriceX96 uint160, liquidity uint128, tick int24",
)
V3_POOL_EVENTS = (
    V3_BURN, V3_COLLECT, V3_COLLECT_PROTOCOL, V3_FLASH, V3_INCREASE_OBSERVATION_CARDINALITY_NEXT,
    V3_INITIALIZE, V3_MINT, V3_SET_FEE_PROTOCOL,
)

# V3 factory events.
V3_FEE_AMOUNT_ENABLED = _event(
    "FeeAmountEnabled",
    "0xc66a3fdf07232cdd185febcc6579d408c241b47ae2f9907d84be655141eeaecc",
    "fee uint24*, tickSpacing int24*",
)
V3_OWNER_CHANGED = _event(
    "OwnerChanged",
    "0xb532073b38c83145e3e5135377a08bf9aab55bc0fd7c1179cd4fb995d2a5159c",
    "oldOwner address*, newOwner address*",
)
V3_POOL_CREATED = _event(
    "PoolCreated",
    "0x783cca1c0412dd0d695e784568c96da2e9c22ff989357a2e8b1d9b2b4e6b7118",
    "token0 address*, token1 address*, fee uint24*, tickSpacing int24, pool address",
)
V3_FACTORY_EVENTS = (V3_POOL_CREATED, V3_FEE_AMOUNT_ENABLED, V3_OWNER_CHANGED)

# Constant-product (V2) factory and pair events.
V2_PAIR_CREATED = _event(
    "PairCreated",
    "0x0d3648bd0f6ba80134a33ba9275ac585d9d315f0ad8355cddefde31afa28d0e9",
    "token0 address*, token1 address*, pair address, noname uint256",
)
V2_SWAP = _event(
    "Swap",
    "0xd78ad95fa46c994b6551d0da85fc275fe613ce37657fb8d5e3d130840159d822",
    "sender address*, amount0In uint256, amount1In uint256, amount0Out uint256, amount1Out uint256, to address*",
)
V2_EVENTS = (V2_PAIR_CREATED, V2_SWAP)

ALL_EVENTS = ERC20_EVENTS + V3_POOL_EVENTS + (V3_SWAP,) + V3_FACTORY_EVENTS + V2_EVENTS

# Known factory deployments: Ethereum from block 12,369,621 and Base from block 1,371,680.
V3_FACTORY_ETHEREUM = "0x1f98431c8ad98523631ae4a59f267346ea31f984"
V3_FACTORY_BASE = "0x33128a8fc17869897dce68ed026d694621f6fdfd"

# ERC-20 functions.
ERC20_FUNCTIONS = (
    _fn("name", "0x06fdde03", "", "_0 string"),
    _fn("approve", "0x095ea7b3", "_spender address, _value uint256", "_0 bool"),
    _fn("totalSupply", "0x18160ddd", "", "_0 uint256"),
    _fn("transferFrom", "0x23b872dd", "_from address, _to address, _value uint256", "_0 bool"),
    _fn("decimals", "0x313ce567", "", "_0 uint8"),
    _fn("balanceOf", "0x70a08231", "_owner address", "_0 uint256"),
    _fn("symbol", "0x95d89b41", "", "_0 string"),
    _fn("transfer", "0xa9059cbb", "_to address, _value uint256", "_0 bool"),
    _fn("allowance", "0xdd62ed3e", "_owner address, _spender address", "_0 uint256"),
)

# V3 pool functions.
V3_POOL_FUNCTIONS = (
    _fn("burn", "0xa34123a7", "tickLower int24, tickUpper int24, amount uint128", "amount0 uint256, amount1 uint256"),
    _fn(
        "collect", "0x4f1eb3d8",
        "recipient address, tickLower int24, tickUpper int24, amount0Requested uint128, amount1Requested uint128",
        "amount0 uint128, amount1 uint128",
    ),
    _fn(
        "collectProtocol", "0x85b66729",
        "recipient address, amount0Requested uint128, amount1Requested uint128",
        "amount0 uint128, amount1 uint128",
    ),
    _fn("factory", "0xc45a0155", "", "_0 address"),
    _fn("fee", "0xddca3f43", "", "_0 uint24"),
    _fn("feeGrowthGlobal0X128", "0xf3058399", "", "_0 uint256"),
    _fn("feeGrowthGlobal1X128", "0x46141319", "", "_0 uint256"),
    _fn("flash", "0x490e6cbc", "recipient address, amount0 uint256, amount1 uint256, data bytes", ""),
    _fn("increaseObservationCardinalityNext", "0x32148f67", "observationCardinalityNext uint16", ""),
    _fn("initialize", "0xf637731d", "sqrtPriceX96 uint160", ""),
    _fn("liquidity", "0x1a686502", "", "_0 uint128"),
    _fn("maxLiquidityPerTick", "0x70cf754a", "", "_0 uint128"),
    _fn(
        "mint", "0x3c8a7d8d",
        "recipient address, tickLower int24, tickUpper int24, amount uint128, data bytes",
        "amount0 uint256, amount1 uint256",
    ),
    _fn(
        "observations", "0x252c09d7", "_0 uint256",
        "blockTimestamp uint32, tickCumulative int56, secondsPerLiquidityCumulativeX128 uint160, initialized bool",
    ),
    _fn(
        "observe", "0x883bdbfd", "secondsAgos uint32[]",
        "tickCumulatives int56[], secondsPerLiquidityCumulativeX128s uint160[]",
    ),
    _fn(
        "positions", "0x514ea4bf", "_0 bytes32",
        "liquidity uint128, feeGrowthInside0LastX128 uint256, feeGrowthInside1LastX128 uint256, "
        "tokensOwed0 uint128, tokensOwed1 uint128",
    ),
    _fn("protocolFees", "0x1ad8b03b", "", "token0 uint128, token1 uint128"),
    _fn("setFeeProtocol", "0x8206a4d1", "feeProtocol0 uint8, feeProtocol1 uint8", ""),
    _fn(
        "slot0", "0x3850c7bd", "",
        "sqrtPriceX96 uint160, tick int24, observationIndex uint16, observationCardinality uint16, "
        "observationCardinalityNext uint16, feeProtocol uint8, unlocked bool",
    ),
    _fn(
        "snapshotCumulativesInside", "0xa38807f2", "tickLower int24, tickUpper int24",
        "tickCumulativeInside int56, secondsPerLiquidityInsideX128 uint160, secondsInside uint32",
    ),
    _fn(
        "swap", "0x128acb08",
        "recipient address, zeroForOne bool, amountSpecified int256, sqrtPriceLimitX96 uint160, data bytes",
        "amount0 int256, amount1 int256",
    ),
    _fn("tickBitmap", "0x5339c296", "_0 int16", "_0 uint256"),
    _fn("tickSpacing", "0xd0c93a7c", "", "_0 int24"),
    _fn(
        "ticks", "0xf30dba93", "_0 int24",
        "liquidityGross uint128, liquidityNet int128, feeGrowthOutside0X128 uint256, feeGrowthOutside1X128 uint256, "
        "tickCumulativeOutside int56, secondsPerLiquidityOutsideX128 uint160, secondsOutside uint32, initialized bool",
    ),
    _fn("token0", "0x0dfe1681", "", "_0 address"),
    _fn("token1", "0xd21220a7", "", "_0 address"),
)

# V3 factory functions.
V3_FACTORY_FUNCTIONS = (
    _fn("createPool", "0xa1671295", "tokenA address, tokenB address, fee uint24", "_0 address"),
    _fn("enableFeeAmount", "0x8a7c195f", "fee uint24, tickSpacing int24", ""),
    _fn("feeAmountTickSpacing", "0x22afcccb", "fee uint24", "_0 int24"),
    _fn("getPool", "0x1698ee82", "tokenA address, tokenB address, fee uint24", "_0 address"),
    _fn("owner", "0x8da5cb5b", "", "_0 address"),
    _fn("setOwner", "0x13af4035", "_owner address", ""),
)

ALL_FUNCTIONS = ERC20_FUNCTIONS + V3_POOL_FUNCTIONS + V3_FACTORY_FUNCTIONS
